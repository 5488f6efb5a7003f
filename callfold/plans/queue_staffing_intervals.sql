-- Per queue and half hour: legs started, seconds of agent time, and the most legs active at one moment.
WITH kept AS (SELECT DISTINCT * FROM timed_legs
  WHERE originating_direction_type = 'inbound' AND queue_name IS NOT NULL AND leg_end_datetime > leg_start_datetime
),
parts AS (
  SELECT regexp_replace(queue_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS queue_name, leg_start_datetime AS s, leg_end_datetime AS e,
    unnest(generate_series(time_bucket(INTERVAL 30 MINUTE, leg_start_datetime), leg_end_datetime - INTERVAL 1 MICROSECOND, INTERVAL 30 MINUTE)) AS interval_start
  FROM kept
),
moments AS (SELECT DISTINCT queue_name, interval_start, greatest(s, interval_start) AS moment FROM parts),
peaks AS (
  SELECT queue_name, interval_start, max(n) AS peak_legs
  FROM (
    SELECT m.queue_name, m.interval_start, m.moment, count(*) AS n
    FROM moments m JOIN parts p ON p.queue_name = m.queue_name AND p.interval_start = m.interval_start AND p.s <= m.moment AND p.e > m.moment
    GROUP BY ALL
  )
  GROUP BY ALL
)
SELECT queue_name, interval_start, count_if(s >= interval_start) AS started,
  sum(epoch_us(least(e, interval_start + INTERVAL 30 MINUTE)) - epoch_us(greatest(s, interval_start))) / 1000000 AS busy_seconds,
  any_value(peak_legs) AS peak_legs
FROM parts JOIN peaks USING (queue_name, interval_start)
GROUP BY queue_name, interval_start
