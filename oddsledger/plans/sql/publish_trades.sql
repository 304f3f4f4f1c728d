SELECT * FROM {{export_trades}} SEMI JOIN {{monthly_unique_trades}} USING (trade_id)
