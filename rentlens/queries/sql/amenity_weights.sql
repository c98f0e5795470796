SELECT * EXCLUDE (market) FROM $market_amenity_weights WHERE market = 'home'
