SELECT yearqtr, value FROM {{properties_in_compliance}}
