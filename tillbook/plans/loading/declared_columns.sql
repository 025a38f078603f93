SELECT * FROM (VALUES
    ('dim_locations', 'location_key', 'bigint', NULL),
    ('dim_locations', 'location_name', 'string', 100),
    ('dim_locations', 'brand', 'string', 50),
    ('dim_locations', 'region', 'string', 50),
    ('dim_locations', 'toast_loc_id', 'string', 20),
    ('qu_location_crosswalk', 'location_key', 'bigint', NULL),
    ('qu_location_crosswalk', 'location_name', 'string', 100),
    ('qu_location_crosswalk', 'qu_store_code', 'string', 20),
    ('toast_transactions', 'transaction_id', 'string', 20),
    ('toast_transactions', 'location_id', 'string', 20),
    ('toast_transactions', 'transaction_date', 'date', NULL),
    ('toast_transactions', 'net_sales', 'amount', NULL),
    ('toast_transactions', 'discount_amount', 'amount', NULL),
    ('toast_transactions', 'covers', 'int', NULL),
    ('qu_transactions', 'order_id', 'string', 20),
    ('qu_transactions', 'store_code', 'string', 20),
    ('qu_transactions', 'order_date', 'date', NULL),
    ('qu_transactions', 'gross_sales', 'amount', NULL),
    ('qu_transactions', 'promo_deductions', 'amount', NULL),
    ('qu_transactions', 'guest_count', 'int', NULL),
    ('r365_gl_entries', 'entry_id', 'string', 20),
    ('r365_gl_entries', 'location_code', 'string', 20),
    ('r365_gl_entries', 'account_code', 'int', NULL),
    ('r365_gl_entries', 'account_name', 'string', 100),
    ('r365_gl_entries', 'posting_date', 'date', NULL),
    ('r365_gl_entries', 'amount', 'amount', NULL)
) AS declared (table_name, name, data_type, width)
