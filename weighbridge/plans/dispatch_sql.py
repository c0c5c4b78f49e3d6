"""DuckDB reference query for :mod:`weighbridge.plans.dispatch`."""

from weighbridge.season import REPORTING_YEAR

_BASE64 = "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"

DISPATCH_TRIGGERS = f"""
SELECT * EXCLUDE (publish_time),
    job IS NOT NULL AND row_number() OVER (PARTITION BY job ORDER BY publish_time DESC, message_id DESC) = 1 AS started
FROM (
    SELECT message_id, deliveries, publish_time,
        if(regexp_full_match(message_data, '{_BASE64}'), try(decode(from_base64(message_data))), NULL) AS command,
        CASE command WHEN 'facility updates' THEN 'publish_all' WHEN 'validate' THEN 'validation_report' END AS job,
        timezone('UTC', publish_time)::DATE AS run_date,
        CASE job WHEN 'publish_all' THEN {REPORTING_YEAR} WHEN 'validation_report' THEN year(run_date) - 1 END::INTEGER
            AS report_year
    FROM (SELECT *, count(*) AS deliveries FROM trigger_messages GROUP BY ALL)
)
"""
