SELECT latest FROM (SELECT max(observed_on) AS latest FROM fact) WHERE latest < DATE '2027-01-10' - INTERVAL 14 DAY
