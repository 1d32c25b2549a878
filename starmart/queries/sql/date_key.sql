SELECT cart_id, order_date, strftime(order_date, '%Y%m%d')::BIGINT AS date_id FROM shop_orders
