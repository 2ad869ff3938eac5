SELECT form_id, position, response_id, fault AS reason FROM {{ current_responses }} WHERE fault IS NOT NULL
