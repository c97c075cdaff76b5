"""shoplens.ml"""
