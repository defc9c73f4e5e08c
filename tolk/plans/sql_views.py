"""Normalised input views as SQL, the shared prefix of the reference SQL of each report.

The reference SQL states what a report returns in plain set terms, independently of the
DataFrame plans, and runs on DuckDB over the same Parquet tables registered as views under
their own names. Tests compare each plan with its reference SQL.
"""

# CTEs over the raw tables: current deliveries, normalised referral/person/contact/language
# rows, and the default reporting window (newest period_start and the month before).
VIEWS = """
WITH cur AS (
  SELECT submission_id, audit_id, org_code, period_start, period_end,
         CAST(date_trunc('month', period_start) AS DATE) AS month
  FROM submission WHERE is_latest
), win AS (
  SELECT max(period_start) AS anchor,
         CAST(max(period_start) - INTERVAL 1 MONTH AS DATE) AS first
  FROM submission
), ref AS (
  SELECT r.pathway_id, r.record_number, r.submission_id, r.audit_id, r.referral_date,
         r.first_session_date, r.discharge_date, rtrim(r.end_code) AS end_code,
         r.treatment_contacts,
         coalesce(lower(trim(r.use_pathway)) IN ('true', '1'), false) AS use_pathway,
         coalesce(lower(trim(r.completed)) IN ('true', '1'), false) AS completed,
         coalesce(lower(trim(r.recovered)) IN ('true', '1'), false) AS recovered,
         coalesce(lower(trim(r.improved)) IN ('true', '1'), false) AS improved,
         coalesce(lower(trim(r.not_caseness)) IN ('true', '1'), false) AS not_caseness,
         c.org_code, c.period_start, c.period_end, c.month
  FROM referral r JOIN cur c USING (submission_id, audit_id)
), per AS (
  SELECT record_number, person_id, submission_id, audit_id,
         lower(rtrim(preferred_code)) AS preferred_code
  FROM person
), con AS (
  SELECT k.contact_id, k.pathway_id, k.record_number, k.submission_id, k.audit_id,
         k.contact_date, rtrim(k.attendance_code) AS attendance_code,
         rtrim(k.appointment_type) AS appointment_type,
         lower(rtrim(k.treatment_code)) AS treatment_code,
         upper(rtrim(k.interpreter_code)) AS interpreter_code,
         c.org_code, c.period_start, c.period_end, c.month,
         coalesce(rtrim(k.attendance_code) IN ('5', '05', '6', '06')
                  AND rtrim(k.appointment_type) IN ('2', '02', ' 2', '3', '03', ' 3',
                                                    '5', '05', ' 5'), false) AS att_treat
  FROM contact k JOIN cur c USING (submission_id, audit_id)
), lang AS (
  SELECT lower(rtrim(language_code)) AS language_code, rtrim(language_name) AS language_name
  FROM languages
)
"""

# Period-start predicates: the default window, or every month.
IN_WINDOW = "BETWEEN (SELECT first FROM win) AND (SELECT anchor FROM win)"
ALL_MONTHS = "IS NOT NULL"

# Reference SQL of the interpreter labels and the reported end codes.
INTERPRETER_LABEL_SQL = """CASE {c} WHEN '1' THEN 'Yes - Professional interpreter'
  WHEN '2' THEN 'Yes - Family member or friend' WHEN '3' THEN 'Yes - Another Person'
  WHEN '4' THEN 'No - Interpreter not required'
  WHEN '5' THEN 'No - Interpreter was required but did not attend'
  WHEN 'X' THEN 'Not Known (Not Recorded)' END"""
REPORTED_END_CODES_SQL = ("('10','11','12','13','14','16','17','40','42','43','44','46','47',"
                          "'48','49','50','96')")
