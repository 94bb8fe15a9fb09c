SELECT trade_reference, settlement_amount / nullif(market_volume, 0) AS ratio_instruction_vs_market
FROM latest_trades
