SELECT * FROM calendar_nights WHERE city = 'port-velmorra' AND snapshot = DATE '2024-03-01'
