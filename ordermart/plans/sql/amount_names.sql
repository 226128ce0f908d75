'^(?:.*price|.*amount.*|.*_fee|.*commission|points_used|rebate|discount_share|total_units)$'
