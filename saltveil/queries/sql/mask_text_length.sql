SELECT ticket_id, length(subject)::INTEGER AS subject_len, length(body)::INTEGER AS body_len FROM support_tickets
