SELECT * FROM {{hourly_weighted_median}}
