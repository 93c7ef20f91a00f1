-- Expression: the block key of the columns receiver and sender.
coalesce(receiver, 'null') || ':' || coalesce(sender, 'null')
