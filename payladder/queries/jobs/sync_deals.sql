FROM {{ normalize_deals }} WHERE close_date >= DATE '2025-04-01'
