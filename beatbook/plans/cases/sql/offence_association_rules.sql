WITH RECURSIVE held AS (
    SELECT DISTINCT incident_number, incident_category AS item FROM incidents_raw WHERE incident_number IS NOT NULL),
subsets (incident_number, items) AS (
    SELECT incident_number, [item] FROM held
    UNION ALL
    SELECT incident_number, list_append(items, item)
    FROM subsets JOIN held USING (incident_number)
    WHERE item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item) >= 5),
counts AS (
    SELECT items, count(*) AS cases, (SELECT count(DISTINCT incident_number) FROM held) AS total
    FROM subsets
    GROUP BY items),
rules AS (SELECT *, unnest(items) AS consequent FROM counts WHERE len(items) > 1 AND cases * 10000 >= total)
SELECT array_to_string(rest.items, '|') AS antecedent, consequent, rules.cases AS case_count,
       rules.cases / rules.total AS support, rules.cases / rest.cases AS confidence,
       confidence / (own.cases / rules.total) AS lift
FROM rules
JOIN counts rest ON rest.items = [item FOR item IN rules.items IF item <> consequent]
JOIN counts own ON own.items = [consequent]
