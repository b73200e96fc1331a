SELECT * FROM searches WHERE datetime >= (SELECT max(datetime) - INTERVAL 168 HOUR FROM searches)
