SELECT * FROM {{first_hearing_figures}}
