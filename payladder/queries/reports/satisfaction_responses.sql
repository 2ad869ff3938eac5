FROM customer_satisfaction WHERE year = 2025 AND quarter = 2
