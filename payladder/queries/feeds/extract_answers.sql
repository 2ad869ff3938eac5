SELECT form_id, position, field, response_id, question_id, answer_kind, answer_value FROM {{ current_answers }}
