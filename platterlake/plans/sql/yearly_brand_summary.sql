SELECT * FROM published_yearly_brand
