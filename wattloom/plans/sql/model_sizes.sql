-- The rows and newest date of the five models that are built from the events.
SELECT model, layer, materialized, ifnull(sum(row_count), 0)::BIGINT AS row_count, max(event_date) AS newest_date
FROM (VALUES ('events', 'staging', 'table'), ('hourly', 'intermediate', 'table'), ('quality', 'intermediate', 'view'),
             ('kpis', 'mart', 'table'), ('anomalies', 'mart', 'table')) models(model, layer, materialized)
NATURAL LEFT JOIN ${build_all_models}
GROUP BY ALL
