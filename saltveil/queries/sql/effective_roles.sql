WITH RECURSIVE paths (database_id, role_name, reached_role, inherited, trail) AS (
    SELECT database_id, member_role, granted_role, inherit_option, [granted_role] FROM role_members
    UNION
    SELECT p.database_id, role_name, granted_role, inherited AND inherit_option, list_append(trail, granted_role)
    FROM paths p JOIN role_members m ON m.database_id = p.database_id AND member_role = reached_role
    WHERE NOT list_contains(trail, granted_role)
)
SELECT database_id, role_name, reached_role, min(len(trail))::INTEGER AS hops, bool_or(inherited) AS inherited
FROM paths WHERE role_name <> reached_role GROUP BY ALL
