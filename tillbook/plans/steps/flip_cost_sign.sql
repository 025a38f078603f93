SELECT *, -amount AS cost_amount FROM r365_gl_entries
