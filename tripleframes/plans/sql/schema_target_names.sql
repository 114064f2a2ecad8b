SELECT job_name, document_target, 'schemas/' || replace(document_target, '/', ':') AS schema_target
FROM job_targets
