-- uses: judged_replies
SELECT response_id, request_id, outcome FROM judged_replies
