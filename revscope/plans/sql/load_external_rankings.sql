SELECT *, count(*) OVER (PARTITION BY kind, name) AS n_listings FROM rankings
