-- Commuter snapshot with defaults for missing fields and the last trip day decoded.
SELECT id, user_id, employer_id, city, preferred_mode, total_co2_saved_kg, total_points, current_streak, badge,
       COALESCE(is_active, true) AS is_active, created_at, monthly_goal_kg,
       COALESCE(streak_freeze_count, 0) AS streak_freeze_count, COALESCE(notify_enabled, true) AS notify_enabled,
       COALESCE(notify_hour, 8) AS notify_hour, COALESCE(streak_shields, 0) AS streak_shields,
       CASE WHEN regexp_full_match(substr(last_trip_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(substr(last_trip_date, 1, 10) AS DATE) END AS last_trip_day
FROM commuters
