SELECT yearqtr, value, count FROM {{avg_days_to_first_inspection}}
