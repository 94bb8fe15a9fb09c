SELECT trade_reference,
       ('0x' || substr(md5(trader_id), 1, 15))::BIGINT AS trader_key,
       ('0x' || substr(md5(counterparty_id), 1, 15))::BIGINT AS counterparty_key,
       ('0x' || substr(md5(security_id), 1, 15))::BIGINT AS security_key,
       strftime(day, '%Y%m%d')::BIGINT AS date_key
FROM latest_trades
