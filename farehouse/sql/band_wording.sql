-- The short name and the text format of each fare class.
SELECT * FROM (VALUES
    (0, 'Low 🟢', 'Tarifa Baja  ($%.2f - $%.2f)'),
    (1, 'Mid 🟡', 'Tarifa Media ($%.2f - $%.2f)'),
    (2, 'High 🔴', 'Tarifa Alta  ($%.2f - $%.2f)')
) AS wording(label, class_name, pattern)
