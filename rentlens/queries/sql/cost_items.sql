SELECT * EXCLUDE (market) FROM $market_cost_items WHERE market = 'home'
