SELECT DISTINCT ON (case_id)
       case_id, provider_id, coalesce(nullif(provider_group, ''), 'DEMAIS') AS provider_group,
       state_code, link_type, removed_on
FROM wf_cases LEFT JOIN providers ON provider_code = customer_code
ORDER BY case_id, provider_id DESC
