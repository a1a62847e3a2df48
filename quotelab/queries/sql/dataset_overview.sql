SELECT count(*) AS n_rows, min(seance) AS first_seance, max(seance) AS last_seance,
       count(DISTINCT seance) AS trading_days, count(DISTINCT valeur) AS n_names,
       coalesce(sum(quantite_negociee), 0)::BIGINT AS total_volume,
       coalesce(sum(nb_transaction), 0)::BIGINT AS total_trades
FROM daily_quotes
