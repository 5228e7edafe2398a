-- The dates and times of each worklist case as reports show them.
-- uses: worklist
SELECT case_id,
       opened_at::DATE AS opened_on,
       strftime(opened_at, '%m-%Y') AS opened_month,
       due_at::DATE AS due_on,
       strftime(due_at, ' %H:%M') AS due_time,
       started_at::DATE AS started_on,
       strftime(started_at, '%m-%Y') AS started_month,
       strftime(started_at, '%H:%M') AS start_time,
       activity_due_at::DATE AS activity_due_on,
       strftime(activity_due_at, '%H:%M') AS activity_due_time
FROM worklist
