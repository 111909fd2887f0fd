SELECT ticker AS company_name, make_timestamp(epoch_us(trade_time))::DATE AS date,
       first(price ORDER BY trade_time, topic, msg_partition, msg_offset) AS price_open,
       last(price ORDER BY trade_time, topic, msg_partition, msg_offset) AS price_close,
       sum(shares)::BIGINT AS volume, count(*) AS trade_count
FROM ${land_messages}
WHERE ticker IS NOT NULL AND trade_time IS NOT NULL AND price IS NOT NULL AND shares IS NOT NULL
GROUP BY ALL
