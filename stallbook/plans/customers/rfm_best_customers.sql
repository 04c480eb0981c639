-- uses: rfm_segment_labels
SELECT
    CAST(row_number() OVER (
        ORDER BY reverse(rfm_segment) DESC, monetary DESC NULLS LAST, customer_unique_id
    ) AS INTEGER) AS row_no,
    * EXCLUDE (rfm_segment, segment_label)
FROM rfm_segment_labels
QUALIFY row_no <= 10
