SELECT *, count(*) OVER (PARTITION BY file_name, upper(system_type)) - 1 AS superseded
FROM audit_records
QUALIFY row_number() OVER (
    PARTITION BY file_name, upper(system_type) ORDER BY lastupdated DESC, logscan_id DESC
) = 1
