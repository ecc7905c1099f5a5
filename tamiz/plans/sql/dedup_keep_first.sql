SELECT row_order, categoria, region, vendedor, copies
FROM ${judged_feed}
WHERE fate <> 'duplicate'
