"""DataFrame -> DataFrame operators of the commute domain."""
