-- uses: weekly_pnl
SELECT * EXCLUDE (brand, location_name) FROM weekly_pnl
