"""Writers: CSV hand-off parts, appended match results, indexed CSV, name lists."""
