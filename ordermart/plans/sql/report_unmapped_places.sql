SELECT province, city, district, order_id FROM (${build_mart}) WHERE province_abbr IS NULL
