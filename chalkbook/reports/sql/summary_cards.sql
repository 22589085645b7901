-- uses: summary_stats
SELECT
    athlete_id,
    'current weight' AS card,
    replace(current_weight || ' lbs', '.0 ', ' ') AS headline,
    replace('started ' || start_weight || ' lbs', '.0 ', ' ') AS caption,
    replace(if(weight_change > 0, '+', '') || weight_change || ' lbs', '.0 ', ' ') AS delta
FROM summary_stats
UNION ALL
SELECT athlete_id, 'total sessions', total_sessions::VARCHAR, 'since ' || start_date, NULL
FROM summary_stats
UNION ALL
SELECT athlete_id, 'total volume', round(total_volume / 1000)::BIGINT || 'k lbs', 'all exercises', NULL
FROM summary_stats
UNION ALL
SELECT
    athlete_id, 'needs attention', if(most_stale_days = 0, '—', most_stale_days::VARCHAR) || ' days',
    replace(most_stale, '_', ' '), NULL
FROM summary_stats
