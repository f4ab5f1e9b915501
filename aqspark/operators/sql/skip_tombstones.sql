SELECT * FROM topic_messages WHERE payload IS NOT NULL
