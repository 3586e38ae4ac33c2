-- Sales roster rows of every month.
SELECT period AS month, employee_id AS agent, hrm_id, date_employment
FROM employees
WHERE employee_type = 'Специалист отдела продаж'
  AND employee_work_type = 'Риэлтор'
  AND employee_status_priority
  AND department_name IN ('Отдел новостроек', 'Отдел продаж', 'Департамент межрегиональных сделок', 'Департамент новостроек', 'Департамент продаж', 'Отдел загородной недвижимости', 'Отдел коммерческой недвижимости', 'Отдел межрегиональных и международных сделок')
