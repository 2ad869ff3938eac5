-- Deal rows with their amount as reports print it.
SELECT *, '$' || regexp_replace((cents * 0.01)::VARCHAR, '\.00$|0$', '') AS printed FROM {{ deals_in_cents }}
