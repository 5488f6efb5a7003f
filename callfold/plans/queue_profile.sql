-- Inbound legs since the start date per queue and vendor, with vendor family and language from the queue name.
SELECT
  queue_name,
  CASE
    WHEN queue_name LIKE 'AMC%' THEN 'AMC'
    WHEN queue_name LIKE 'KON_BR%' THEN 'KON_BR'
    WHEN queue_name LIKE 'SUPORTE%' THEN 'SUPORTE'
    WHEN queue_name LIKE 'FS_CC%' THEN 'FS_CC'
    WHEN queue_name LIKE 'FS%' THEN 'FS'
    WHEN queue_name LIKE 'EST_SOPORTE%' THEN 'ESTADO'
    WHEN queue_name LIKE 'S02_EST%' THEN 'ESTADO'
    WHEN queue_name LIKE 'KON%' THEN 'KON'
    WHEN queue_name LIKE 'AEC%' THEN 'AEC'
    WHEN queue_name LIKE 'LT%' THEN 'LT'
    WHEN queue_name LIKE 'HVC_BLACK%' THEN 'HVC_BLACK'
    WHEN queue_name LIKE 'LAE%' THEN 'LAE'
    ELSE 'S/I'
  END AS fabrica,
  factory_name,
  CASE
    WHEN queue_name LIKE '%PT' THEN 'PT'
    WHEN queue_name LIKE '%ES' THEN 'ES'
    WHEN queue_name LIKE '%EN' THEN 'EN'
    WHEN queue_name LIKE 'KON_BR%' THEN 'PT'
    WHEN queue_name LIKE 'SUPORTE%' THEN 'PT'
    WHEN queue_name LIKE '%BR' THEN 'PT'
    WHEN queue_name LIKE '%SSC' THEN 'ES'
    WHEN queue_name = 'AIRLINE_HELPCENTER' THEN 'PT'
    ELSE 'S/I'
  END AS idioma,
  count(*) AS n
FROM segments
WHERE conversation_date >= DATE '2024-01-01'
  AND originating_direction_type = 'inbound'
  AND queue_name NOT LIKE '%GSS%'
  AND queue_name NOT LIKE '%CARGO%'
  AND queue_name NOT IN ('EPA_TRIGGER', 'SCRIPT_FS_CONSULT', 'SCRIPT_CC_CONSULT', 'SCRIPT_BAGGAGE_PROBLEM_TRANSFER',
                         'AMC_SERVICIO_PAQUETES_FFP', 'AMC_SERVICIO_PAQUETES_NFFP')
GROUP BY queue_name, factory_name
