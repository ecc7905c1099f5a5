SELECT row_order, rejection_reason = '' AS is_valid, rejection_reason
FROM ${judged_feed}
WHERE fate <> 'duplicate'
