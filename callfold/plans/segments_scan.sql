-- Every agent leg with its nine declared columns.
SELECT conversation_id, conversation_date, queue_name, factory_name, talk_time_second, held_time_second,
  message_type, agent_bp_number, originating_direction_type
FROM segments
