SELECT row_order, cantidad, precio_unitario, total, was_negative
FROM ${parsed_feed}
