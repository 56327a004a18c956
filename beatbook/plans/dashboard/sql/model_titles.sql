-- The three model families and how they are shown.
SELECT *
FROM (VALUES ('random_forest', 'Random Forest'), ('linear_svc', 'Linear Svc'), ('naive_bayes', 'Naive Bayes'))
     families(family, title)
