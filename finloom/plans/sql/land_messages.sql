WITH decoded AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, sent_at, msg_value, try(decode(msg_value)) AS body
    FROM tick_messages
), objects AS (
    SELECT *, if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS trade FROM decoded
)
SELECT topic, msg_partition, msg_offset, sent_at,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN trade IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       if(json_type(trade, 'ticker') = 'VARCHAR', trade ->> 'ticker', NULL) AS ticker,
       try_cast(regexp_extract(trade ->> 'trade_time', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$') AS TIMESTAMPTZ)
           AS trade_time,
       if(json_type(trade, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(trade ->> 'price' AS DOUBLE), NULL)
           AS price,
       if(json_type(trade, 'shares') IN ('BIGINT', 'UBIGINT'), try_cast(trade ->> 'shares' AS BIGINT), NULL) AS shares
FROM objects
