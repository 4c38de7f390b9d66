"""Plain Python statements of what the corpus operators return, for small tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import xxhash

SPACE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def shared_lines(docs, min_docs=5, min_length=40):
    """(doc_id, lines, dropped, digest) of (doc_id, text) rows."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= min_length:
                holders[key(line)].add(doc_id)
    rows = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == doc_id]
        rows.append((doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    return rows


def benchmark_hits(docs, items, size=10):
    """(doc_id, words, hit words, items, digest of item ids, contaminated)."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = TERM.findall((text or "").translate(LOWER))
        for k in range(max(1, len(words) - size + 1) if words and item_id is not None else 0):
            windows[tuple(words[k:k + size])].add(item_id)
    sizes = {len(w) for w in windows}
    rows = []
    for doc_id, text in docs:
        words, hit, found = TERM.findall((text or "").translate(LOWER)), set(), set()
        for n in sizes:
            for k in range(len(words) - n + 1):
                if ids := windows.get(tuple(words[k:k + n])):
                    found |= ids
                    hit.update(range(k, k + n))
        rows.append((doc_id, len(words), len(hit), len(found), sha256(",".join(sorted(map(str, found)))), bool(hit)))
    return rows


def quality_counts(docs):
    """(doc_id, words, their characters, symbols, duplicate lines, words in repeated windows, base_failed)."""
    rows = []
    for doc_id, text in docs:
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        rows.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                     len(lines) - len(set(lines)), len(again), len(words) < 50 or 100 * len(again) > 50 * len(words)))
    return rows


def fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(docs, most=3):
    """(doc_id, fingerprint, smallest doc_id reachable)."""
    prints = [fingerprint(text) for _, text in docs]
    distinct = sorted(set(prints))
    of = {p: p for p in distinct}

    def root(p):
        while of[p] != p:
            p = of[p]
        return p

    for k, a in enumerate(distinct):
        for b in distinct[k + 1:]:
            if (a ^ b).bit_count() <= most:
                of[root(a)] = root(b)
    least = {}
    for (doc_id, _), p in zip(docs, prints):
        if doc_id is not None:
            least[root(p)] = min(doc_id, least.get(root(p), doc_id))
    return [(doc_id, f"{p:016x}", least.get(root(p))) for (doc_id, _), p in zip(docs, prints)]


def shared_passages(docs, length=50):
    """(doc_id, words, removed words, digest)."""
    least = {}
    texts = [(doc_id, WORD.findall(text or "")) for doc_id, text in docs]
    for doc_id, words in texts:
        for k in range(len(words) - length + 1 if doc_id is not None else 0):
            w = tuple(words[k:k + length])
            least[w] = min(doc_id, least.get(w, doc_id))
    rows = []
    for doc_id, words in texts:
        gone = set()
        for k in range(len(words) - length + 1 if doc_id is not None else 0):
            if least[tuple(words[k:k + length])] < doc_id:
                gone.update(range(k, k + length))
        rows.append((doc_id, len(words), len(gone), sha256(" ".join(w for k, w in enumerate(words) if k not in gone))))
    return rows


def archived_pages(pages):
    """(page_id, payload bytes, digest, record type, page referred to)."""
    import base64

    least = {}
    for page_id, html in pages:
        if page_id is not None:
            least[html or ""] = min(page_id, least.get(html or "", page_id))
    rows = []
    for page_id, html in pages:
        data = (html or "").encode()
        first = least.get(html or "")
        again = page_id is not None and first < page_id
        rows.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "revisit" if again else "response", first if again else None))
    return rows


def document_tokens(text, tokenizer):
    """Ids of a document for packing: those of the text and the end."""
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def checksum(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def periodic_runs(text):
    """(start, length, period) of every run of a text, and the words that stay."""
    words = WORD.findall(text or "")
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for k in range(len(words) - period + 1):
            if k == len(words) - period or words[k] != words[k + period]:
                if k + period - start >= max(24, 3 * period):
                    found.setdefault((start, k + period - start), period)  # the smallest period comes first
                start = k + 1
    runs = sorted((*where, period) for where, period in found.items())
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return runs, [w for k, w in enumerate(words) if k not in gone]


def run_summary(doc_id, text):
    """A row of the summary of runs."""
    runs, kept = periodic_runs(text)
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
    return (doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs)), sha256(" ".join(kept)))


def resampled(docs, target, percent=10, min_words=20, longest=1, buckets=10_000, seed=2024):
    """(doc_id, features, weight, score, rank)."""

    def words_of(text):
        return TERM.findall((text or "").translate(LOWER))

    def features(text):
        words = words_of(text)
        return [zlib.crc32(" ".join(words[k:k + n]).encode()) % buckets
                for n in range(1, longest + 1) for k in range(len(words) - n + 1)]

    s, t = (Counter(b for _, text in rows for b in features(text)) for rows in (docs, target))
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
    rows = []
    for doc_id, text in docs:
        weight = sum(map(gain, features(text)))
        h = int(sha256(f"{seed}:{doc_id}")[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(features(text)), weight, score, None])
    fit = [r for r, (_, text) in zip(rows, docs) if r[3] is not None and len(words_of(text)) >= min_words]
    for rank, row in enumerate(sorted(fit, key=lambda r: (-r[3], r[0]))[:percent * len(fit) // 100], 1):
        row[4] = rank
    return [tuple(r) for r in rows]


def chat_summary(conversations):
    """(conv_id, turns, digest of turns, characters and digest of what the assistant says)."""
    rows = defaultdict(list)
    for conv_id, turn, role, text in conversations:
        rows[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    found = []
    for conv_id, turns in rows.items():
        turns.sort()
        said = "".join(text for *_, role, text in turns if role == "assistant")
        found.append((conv_id, len(turns), sha256("".join(f"{role}\n{text}\n" for *_, role, text in turns)),
                      len(said), sha256(said)))
    return found
