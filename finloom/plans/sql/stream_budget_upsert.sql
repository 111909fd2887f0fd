SELECT * EXCLUDE (state) FROM ${budget_states} WHERE state = 'new'
