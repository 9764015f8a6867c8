SELECT * FROM ${dated_events} WHERE section = 'realty'
