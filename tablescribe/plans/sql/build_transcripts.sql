SELECT * FROM {{transcripts}}
