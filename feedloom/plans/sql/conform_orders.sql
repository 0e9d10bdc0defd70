SELECT * EXCLUDE (feed, arrived_at, f) FROM conformed_orders WHERE feed = 'orders'
