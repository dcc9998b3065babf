-- uses: verdicts
SELECT delivery_id, sys_id, reject_reason FROM verdicts WHERE table_name = 'task_sla'
