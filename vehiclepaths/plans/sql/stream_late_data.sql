WITH batched AS (
    SELECT agency_id, floor(epoch(fetched_ts) / 21600)::BIGINT * 21600 AS batch_ts, epoch(event_ts)::BIGINT AS ts
    FROM pings
),
watermarks AS (
    SELECT batch_ts,
        max(max(ts)) OVER (ORDER BY batch_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5 AS watermark_ts
    FROM batched GROUP BY batch_ts
)
SELECT batch_ts, agency_id, watermark_ts, count(*) - count(*) FILTER (ts <= watermark_ts) AS accepted_count,
    count(*) FILTER (ts <= watermark_ts) AS late_count
FROM batched JOIN watermarks USING (batch_ts)
GROUP BY batch_ts, agency_id, watermark_ts
