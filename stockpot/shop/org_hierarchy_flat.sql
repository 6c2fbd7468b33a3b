WITH RECURSIVE staff AS (
    SELECT *, row_number() OVER (ORDER BY last_name NULLS LAST, employee_id) AS turn FROM hr_employees
),
tree AS (
    SELECT employee_id, [turn] AS turns, concat('/', last_name) AS path, last_name AS top_manager
    FROM staff
    WHERE manager_id IS NULL
    UNION ALL
    SELECT staff.employee_id, list_append(turns, turn), concat(path, '/', last_name), top_manager
    FROM tree
    JOIN staff ON staff.manager_id = tree.employee_id
)
SELECT employee_id, concat(first_name, ' ', last_name) AS employee_name, manager_id, len(turns)::INT AS depth,
       path AS hierarchy_path, top_manager,
       NOT EXISTS (SELECT 1 FROM hr_employees below WHERE below.manager_id = tree.employee_id) AS is_leaf,
       coalesce(['CEO', 'VP', 'Director', 'Manager'][len(turns)], 'Staff') AS title_level,
       coalesce(department_name, 'Unassigned') AS department,
       row_number() OVER (ORDER BY turns) AS row_order
FROM tree
JOIN hr_employees USING (employee_id)
