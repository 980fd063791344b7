SELECT yearqtr, initial_hearings AS value, 'Number of properties brought to hearing' AS kpi_name
FROM {{first_hearing_figures}}
