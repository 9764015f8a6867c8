WITH users AS (
    SELECT tracked_user, bool_or(event_type = 'listing_click') AS clicked
    FROM ${baseline_events}
    WHERE section = 'autoparts' AND tracked_user IS NOT NULL
    GROUP BY ALL
), splits AS (
    SELECT salt::INT AS salt, clicked, md5(salt || ':' || tracked_user)[1] BETWEEN '0' AND '7' AS in_a
    FROM range(1, 101) salts(salt) LEFT JOIN users ON true
), counts AS (
    SELECT salt,
        count(*) FILTER (in_a) AS n_control,
        count(*) FILTER (NOT in_a) AS n_treatment,
        count(*) FILTER (in_a AND clicked) AS clickers_control,
        count(*) FILTER (NOT in_a AND clicked) AS clickers_treatment,
        ${pooled_z} AS z
    FROM splits
    GROUP BY salt
)
SELECT salt, n_control AS n_a, n_treatment AS n_b, clickers_control AS clickers_a, clickers_treatment AS clickers_b,
    z, p_value, coalesce(p_value < 0.05, false) AS significant
FROM (SELECT *, ${normal_p_value} AS p_value FROM counts)
