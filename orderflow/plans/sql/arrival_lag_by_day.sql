WITH days AS (
    SELECT (msg_time AT TIME ZONE 'UTC')::DATE AS day,
        list_sort(list((epoch_us(msg_time) - epoch_us(created_at)) / 1e6)) AS lags
    FROM $accepted WHERE created_at IS NOT NULL GROUP BY day
)
SELECT
    day,
    len(lags) AS n_messages,
    len([seconds FOR seconds IN lags IF seconds < 0]) AS n_negative,
    len([seconds FOR seconds IN lags IF seconds > 3600]) AS n_over_hour,
    lags[ceil(50 * len(lags) / 100)::BIGINT] AS p50_seconds,
    lags[ceil(95 * len(lags) / 100)::BIGINT] AS p95_seconds,
    lags[ceil(99 * len(lags) / 100)::BIGINT] AS p99_seconds,
    lags[-1] AS max_seconds
FROM days
