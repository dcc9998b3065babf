SELECT delivery_id,
       number.value AS number_value, number.display_value AS number_display_value,
       state.value AS state_value, state.display_value AS state_display_value,
       priority.value AS priority_value, priority.display_value AS priority_display_value,
       assignment_group.value AS assignment_group_value,
       assignment_group.display_value AS assignment_group_display_value,
       assigned_to.value AS assigned_to_value,
       assigned_to.display_value AS assigned_to_display_value,
       cmdb_ci.value AS cmdb_ci_value, cmdb_ci.display_value AS cmdb_ci_display_value,
       parent.value AS parent_value, parent.display_value AS parent_display_value,
       short_description.value AS short_description_value,
       short_description.display_value AS short_description_display_value,
       sys_created_on.value AS sys_created_on_value,
       sys_created_on.display_value AS sys_created_on_display_value,
       sys_updated_on.value AS sys_updated_on_value,
       sys_updated_on.display_value AS sys_updated_on_display_value,
       opened_at.value AS opened_at_value, opened_at.display_value AS opened_at_display_value,
       closed_at.value AS closed_at_value, closed_at.display_value AS closed_at_display_value,
       description.value AS description_value,
       description.display_value AS description_display_value,
       comments.value AS comments_value, comments.display_value AS comments_display_value,
       work_notes.value AS work_notes_value,
       work_notes.display_value AS work_notes_display_value,
       comments_and_work_notes.value AS comments_and_work_notes_value,
       comments_and_work_notes.display_value AS comments_and_work_notes_display_value,
       u_shared_work_notes.value AS u_shared_work_notes_value,
       u_shared_work_notes.display_value AS u_shared_work_notes_display_value,
       close_notes.value AS close_notes_value,
       close_notes.display_value AS close_notes_display_value,
       approval_history.value AS approval_history_value,
       approval_history.display_value AS approval_history_display_value
FROM task_records
