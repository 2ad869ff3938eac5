FROM {{ company_satisfaction }}
