SELECT * FROM r365_gl_entries
