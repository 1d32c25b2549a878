SELECT * FROM shop_users
